SELECT step AS round, src, dst, share FROM pruning
