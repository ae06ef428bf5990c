SELECT customerid, ${derived_columns} FROM subscribers
