-- Filing lines of the reporting window's monthly files.
SELECT * FROM volumetric_filings WHERE file_month IN ({window})
