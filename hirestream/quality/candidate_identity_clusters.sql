WITH RECURSIVE contacts AS (
    SELECT id, unnest([
        'email ' || nullif(
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
        ),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM candidates
), reached(id, other) AS (
    SELECT id, id FROM candidates
    UNION
    SELECT reached.id, theirs.id
    FROM reached
    JOIN contacts ours ON ours.id = reached.other
    JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT id AS candidate_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
