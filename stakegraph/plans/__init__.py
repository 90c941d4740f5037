"""Building blocks for iterative plans: materialized intermediates, skew-aware joins and windows, frontier loops."""
