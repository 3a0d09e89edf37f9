SELECT fulfilment_line_id, line_key,
       xor(list_reduce(
             flatten(list_transform(string_split(line_key, ''), lambda c: [ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
             lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384),
             4294967295::BIGINT),
           4294967295) AS line_hash
FROM order_lines
