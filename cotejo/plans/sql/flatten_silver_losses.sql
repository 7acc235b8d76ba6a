SELECT * EXCLUDE (row_id, perdidas, is_object) FROM loss_rows
