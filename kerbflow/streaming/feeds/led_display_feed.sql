SELECT total_time AS processing_time, key, value FROM published_records WHERE feed = 'led_display'
