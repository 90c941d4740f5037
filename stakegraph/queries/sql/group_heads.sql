SELECT id, head, head_count FROM heads
