"""Default parameters of the analyses.  Every one can be overridden by callers."""

# Study region (Greater Vancouver): an open box, points on an edge are outside.
REGION = {"lat_min": 49.0, "lat_max": 49.5, "lon_min": -123.5, "lon_max": -122.0}

# Earth is modelled as a sphere of this diameter for great-circle distances.
EARTH_DIAMETER_KM = 12742.0
EARTH_RADIUS_KM = EARTH_DIAMETER_KM / 2.0

# Search radii in km.
PLACE_MATCH_RADIUS_KM = 0.05      # probe to place, and near-duplicate places
NEIGHBOUR_RADIUS_KM = 0.1         # amenities that share a neighbourhood
CONVENIENCE_RADIUS_KM = 0.2       # fuel station to convenience amenity
RATING_RADIUS_KM = 0.5            # amenity to rating-provider place

# Category groups as shipped in the amenity_groups table.  The analyses read
# the table; these lists are the same values for callers without it.
ENTERTAINMENT = [
    "arts_centre", "bar", "bbq", "bistro", "cafe", "car_rental", "casino", "gambling",
    "leisure", "nightclub", "park", "pub", "restaurant", "stripclub", "theatre",
]
TRANSPORT = [
    "bicycle_parking", "bus_station", "car_sharing", "ferry_terminal", "fuel", "parking",
    "parking_entrance", "seaplane terminal",
]
SCHOOLS = ["college", "school", "university"]
# The convenience list says "fastfood", not "fast_food": fast-food places never
# count towards a fuel station's score.
CONVENIENCE = [
    "atm", "bank", "cafe", "car_wash", "drinking_water", "fastfood", "ice_cream",
    "telephone", "toilets", "vending_machine",
]

# Fast-food chains tracked by name, compared after lower-casing the whole name.
CHAINS = ["subway", "tim hortons"]

# Cluster counts of the clustering analyses.
FAST_FOOD_CLUSTERS = 12
ENTERTAINMENT_HUBS = 20
COMMUTER_ZONES = 7

# Grid cell size in degrees of the density maps.
GRID_CELL_DEG = 0.01

# Months or days must have more than this many edits to enter the bike series.
BIKE_MONTH_MIN_EDITS = 10

TREND_DEGREE = 4
HISTOGRAM_BINS = 10
TOP_CATEGORIES = 100
