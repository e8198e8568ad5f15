"""Basketball jobs: the player-game fact table, its corrections and its reports."""
