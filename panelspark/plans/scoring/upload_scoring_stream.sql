-- However the uploads arrive, the stream ends with the predictions of the batch job.
SELECT * FROM ${upload_scoring}
