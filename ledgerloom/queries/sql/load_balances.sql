SELECT * EXCLUDE source_line_no FROM {{stream_snapshot_merge}}
