"""Default parameters of the catalogue jobs."""

# Ratings must have strictly more votes than this to be scored.
MIN_VOTES = 500
# Half-width of the time band used by every join: partners must lie within
# this many seconds of each other, both ends included.
BAND_SECONDS = 5 * 60
# Largest number of distinct entries the per-title best-scores set keeps.
TOP_K = 10
# Title type a best-scores set's first entry must carry for the title to count
# as a movie.
MOVIE_TYPE = "movie"
# How far behind the newest record time a streamed row may arrive before it is
# dropped as late.
LATENESS_SECONDS = 10 * 60
