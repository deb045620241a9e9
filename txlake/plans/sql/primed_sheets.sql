-- uses: valid_sheets
SELECT * FROM valid_sheets WHERE sheet_no = 1
