-- documents shaped to the document_vectors columns, missing ones as NULL.
SELECT doc_id, text, lang, source, n_chars,
       CAST(NULL AS FLOAT[]) AS text_embedding_vector,
       CAST(NULL AS FLOAT[]) AS source_embedding_vector
FROM documents
