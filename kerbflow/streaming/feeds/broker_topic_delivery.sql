SELECT cluster, topic, key, value
FROM published_records JOIN (
    VALUES
        ('zone_display', 'local', 'zone-display'),
        ('led_display', 'analytics', 'board-display'),
        ('total_1', 'analytics', 'site-totals'),
        ('total_2', 'analytics', 'site-totals-2'),
        ('total_3', 'analytics', 'site-totals-3')
) AS routes (feed, cluster, topic) USING (feed)
