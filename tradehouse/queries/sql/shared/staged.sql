-- The cleaned rows of the monthly files.
SELECT *, if(file_path LIKE '%Item.csv', 'item', 'subitem') AS nivel FROM cleaned_csv_rows
