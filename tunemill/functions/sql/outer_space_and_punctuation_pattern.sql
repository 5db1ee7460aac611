'^[\pZ\t-\r\x1c-\x1f\x85''"\[\]]+|[\pZ\t-\r\x1c-\x1f\x85''"\[\]]+$'
