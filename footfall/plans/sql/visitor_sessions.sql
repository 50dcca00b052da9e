SELECT agent_ip, session_no, session_start, session_end, hits, bytes_sent FROM visits
