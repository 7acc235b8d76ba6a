SELECT g.*, s.valor_silver, s.status AS silver_status FROM gold_answers g JOIN silver_answers s USING (field_id)
