SELECT *, ts::DATE AS day FROM decoded_forum WHERE reject_reason IS NULL
