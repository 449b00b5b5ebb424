WITH winners AS (
    SELECT * EXCLUDE (load_id, loaded_at, offered_id, is_uuid, is_valid) FROM checked_loads
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, load_id DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM candidates
)
SELECT *, if(id IN (SELECT id FROM candidates), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM candidates ANTI JOIN changed USING (id)
