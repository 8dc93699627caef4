-- uses: energy_lines
SELECT * FROM energy_lines WHERE time_block NOT IN ('PFI', 'GOP', 'GPK')
