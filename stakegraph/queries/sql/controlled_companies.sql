SELECT controller, company, round FROM control WHERE round > 0 AND controller IN (SELECT id FROM watched)
