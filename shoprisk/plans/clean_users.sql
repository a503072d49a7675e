SELECT * FROM c_users
