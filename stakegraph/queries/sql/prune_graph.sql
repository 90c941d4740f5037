SELECT src, dst, share FROM pruning WHERE next_phase IS DISTINCT FROM 'prune'
