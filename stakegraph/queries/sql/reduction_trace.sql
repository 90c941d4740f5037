SELECT step, phase, id FROM removals WHERE input = 'register'
