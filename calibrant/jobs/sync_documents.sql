-- uses: new_files, extract_text
SELECT pdf_filename, modified_at AS file_date, raw_text FROM new_files JOIN extract_text ON file_path = pdf_filename
