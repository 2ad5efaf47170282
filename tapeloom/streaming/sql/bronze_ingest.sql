SELECT * EXCLUDE (appended_at, value_bytes) FROM ($decoded_messages)
