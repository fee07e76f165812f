-- All readings of meter DG2093511, matched exactly.
SELECT reading_id, sensor, ts, value, source_file, received_at FROM readings WHERE sensor = 'DG2093511'
