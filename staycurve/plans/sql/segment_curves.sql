-- uses: life_tables
SELECT member_of AS segment, * EXCLUDE (kind, member_of) FROM life_tables WHERE kind = 'segment'
