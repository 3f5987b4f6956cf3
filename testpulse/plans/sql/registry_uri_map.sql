-- One URI per registered version id and suite, from the newest registry row.
SELECT suite, uuid, arg_max(uri, (last_updated IS NOT NULL, last_updated, uri)) AS uri FROM registry GROUP BY suite, uuid
