SELECT id_str AS id_tweet, "user".location AS user_location,
       "user".description AS user_description, "user".followers_count AS user_followers_count,
       "user".created_at AS user_created_at, retweet_count, favorite_count
FROM statuses
