SELECT id, mark, in_share FROM marks JOIN profiles USING (id)
