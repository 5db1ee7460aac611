SELECT DATE '2022-01-01' + CAST(range AS INTEGER) AS full_date FROM range(1461)
