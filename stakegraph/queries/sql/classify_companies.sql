SELECT id, mark FROM marks
