SELECT site, step, phase, id FROM removals WHERE input = 'sites'
