SELECT user_id, session_start, last_play_at, plays, total_ms FROM {{listening_sessions}}
