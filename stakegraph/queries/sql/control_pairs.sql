SELECT question_id, source, target, controls FROM verdicts
