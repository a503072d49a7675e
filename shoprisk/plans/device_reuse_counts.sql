SELECT device_id, device_reuse_count FROM device_reuse
