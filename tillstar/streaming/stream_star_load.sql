-- uses: decode_messages AS incoming, loaded_sales
SELECT * FROM loaded_sales
