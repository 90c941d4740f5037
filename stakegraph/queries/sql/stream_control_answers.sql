SELECT question_id, source, target, asked_at, controls FROM verdicts
