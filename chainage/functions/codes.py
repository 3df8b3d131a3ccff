"""Survey code mappings and expressions for decoding them."""

from chainage.functions.expressions import case_when, is_in

# surf_type codes.
UNPAVED = range(1, 3)
ASPHALT = range(3, 21)
RIGID = range(21, 22)
PAVED = range(3, 22)

# road_type codes (lane layouts) of each road group in the inventory summary.
LAYOUT_GROUPS = {
    1: (1, 6),
    2: (2, 7),
    3: (3, 8, 9, 11, 14, 16, 18, 23, 24, 25),
    4: (4, 10, 12, 13, 22, 26),
    5: (5, 15, 17, 19, 20, 21),
}

# The traffic formulas support two more layouts than the inventory summary.
TRAFFIC_GROUPS = {
    **LAYOUT_GROUPS,
    1: (*LAYOUT_GROUPS[1], 27),
    5: (*LAYOUT_GROUPS[5], 28),
}

# Terrain digits keyed by the letter used in the passenger car equivalent curves: flat, rolling, hilly.
TERRAIN_DIGITS = {"F": 1, "R": 2, "H": 3}

# Count columns by vehicle class. Class 1 is motorcycles and class 8 is slow, unmotorised traffic.
VEHICLE_PREFIX = "num_veh"
LIGHT_VEHICLES = ["num_veh1", "num_veh2", "num_veh3", "num_veh4", "num_veh5a"]
HEAVY_VEHICLES = [
    "num_veh5b",
    "num_veh6a",
    "num_veh6b",
    "num_veh7a",
    "num_veh7b",
    "num_veh7c",
]
MOTORCYCLES = "num_veh1"
SLOW_VEHICLES = "num_veh8"
ALL_VEHICLES = [*LIGHT_VEHICLES, *HEAVY_VEHICLES, SLOW_VEHICLES]


def get_vehicle_columns(columns: list[str]) -> list[str]:
    """Return the vehicle count columns in ``columns``, lowercased and sorted by name."""
    return sorted(
        name.lower() for name in columns if name.lower().startswith(VEHICLE_PREFIX)
    )


def extract_province_id(linkid: str = "linkid") -> str:
    """Extract the province id from the first two characters of a route id."""
    return f"substr({linkid}, 1, 2)"


def extract_lane_side(lane_code: str = "lane_code") -> str:
    """Extract the side of the road (L or R) from the first character of a lane code."""
    return f"substr({lane_code}, 1, 1)"


def extract_terrain_digit(terrain_code: str) -> str:
    """Extract the digit after the letter of a terrain code, or -1 or null if there is none."""
    return f"(find_in_set(substr({terrain_code}, 2, 1), '0,1,2,3,4,5,6,7,8,9') - 1)"


def get_traffic_group(road_type: str) -> str:
    """Map a lane layout to its traffic group (1 to 5), or 0 if the layout is unknown."""
    return case_when(
        ((is_in(road_type, codes), group) for group, codes in TRAFFIC_GROUPS.items()), 0
    )
