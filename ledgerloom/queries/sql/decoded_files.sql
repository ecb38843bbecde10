-- Every extract and report file as text.
WITH files AS (
    SELECT 'extract' AS kind, *, try(decode(content)) AS utf8 FROM extract_files
    UNION ALL
    SELECT 'report', *, try(decode(content)) FROM report_files
)
SELECT kind, file_path, octet_length(content) AS size_bytes, utf8 IS NOT NULL AS is_utf8,
    CASE WHEN utf8 IS NOT NULL THEN regexp_replace(utf8, '^\x{FEFF}', '')
    ELSE array_to_string(list_transform(
        [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(content), '..')],
        lambda byte: CASE WHEN byte < 128 THEN chr(byte) WHEN byte >= 192 THEN chr(byte + 848)
            -- The Windows-1251 characters 128 to 191.
            ELSE 'ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—�™љ›њќћџ ЎўЈ¤Ґ¦§Ё©Є«¬­®Ї°±Ііґµ¶·ё№є»јЅѕї'[byte - 127] END
    ), '') END AS text
FROM files
