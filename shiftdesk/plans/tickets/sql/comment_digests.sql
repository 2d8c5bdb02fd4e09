-- uses: flat_snapshots
SELECT ticket_id, digest, coalesce(len(lines), 0)::INT AS tagged FROM flat_snapshots WHERE is_current
