SELECT right(feed, 1)::INTEGER AS lane, key, value
FROM published_records
WHERE feed IN ('total_2', 'total_3')
