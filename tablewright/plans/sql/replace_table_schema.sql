-- After the replace, the name reads exactly as delete_requests.
SELECT * FROM delete_requests
