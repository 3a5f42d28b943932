-- Every raw quote is published as one message.
SELECT count(*) AS sent FROM quotes_raw
