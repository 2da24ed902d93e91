SELECT * FROM statuses WHERE retweeted IS NOT TRUE
