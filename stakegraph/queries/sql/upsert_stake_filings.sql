SELECT src, dst, share, filing_id FROM closing_stakes
