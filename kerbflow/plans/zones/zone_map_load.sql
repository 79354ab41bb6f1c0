SELECT node_id, zone_id FROM zone_entries
