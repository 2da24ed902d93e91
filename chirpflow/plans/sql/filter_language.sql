SELECT * FROM statuses WHERE lang IN ('es')
