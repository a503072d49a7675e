SELECT * FROM c_shipments
