SELECT * FROM c_sessions
