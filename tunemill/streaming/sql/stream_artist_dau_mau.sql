SELECT * FROM {{mart_artist_dau_mau}}
