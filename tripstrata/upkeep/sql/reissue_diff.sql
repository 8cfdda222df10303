SELECT * FROM reissue_changes
