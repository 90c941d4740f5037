SELECT id, in_share, max_share, max_share > 0.5 AS has_majority_holder, has_holdings FROM profiles
