SELECT file_id, record_no,
       CASE WHEN m_interconnect THEN 'Unknown'
            WHEN trim(regexp_replace(lower(t_interconnect), '[^a-z0-9]+', ' ', 'g')) IN ('ethernet', 'gigabit ethernet') THEN 'Ethernet'
            ELSE t_interconnect END AS interconnect_group
FROM recs WHERE has_interconnect
