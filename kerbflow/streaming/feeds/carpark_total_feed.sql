SELECT key, value FROM published_records WHERE feed = 'total_1'
