SELECT * FROM c_refunds
