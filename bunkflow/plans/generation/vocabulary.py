"""Text generators for synthetic rows. Names are built from parts, so any resemblance to real people is coincidental."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit

from bunkflow.functions.draws import RandomColumnGenerator

# The services that the chain sells.
SERVICE_NAMES = (
    "Wi-Fi",
    "Breakfast",
    "Dinner",
    "Transfer service",
    "Room cleaning",
    "Laundry",
    "Fitness room",
    "Spa treatments",
    "Bike rental",
    "Excursions",
    "Bar",
    "Swimming pool",
    "Parking",
    "Conference room",
    "Cable TV",
    "Coffee bar",
)

_NAME_PREFIXES = "Al Bel Cor Dan El Fen Gal Hal Is Jor Kel Lor Mar Nor Ol Per Quil Ros Sel Tor Ul Ver Wil Zan".split()
_NAME_INFIXES = "a e i o u an en il or ev".split()
_GIVEN_NAME_SUFFIXES = "na ra sa lia mir dan ric vin ko ta".split()
_FAMILY_NAME_SUFFIXES = "berg son ski nov well dale ley mann rez ton stad quist".split()
_TOWN_SUFFIXES = "burg ford haven mouth port stead ville wick".split()
_HOSTEL_ADJECTIVES = "Amber Cosy Golden Hidden Lazy Merry Northern Quiet Rusty Sleepy Sunny Wandering".split()
_HOSTEL_NOUNS = "Anchor Badger Compass Fox Heron Kettle Lantern Maple Otter Pebble Sparrow Willow".split()
_HOSTEL_KINDS = "Backpackers Bunks Hostel House Inn Lodge".split()


def random_person_name(rng: RandomColumnGenerator) -> Column:
    return concat_ws(
        " ",
        _word(rng, "given name", _GIVEN_NAME_SUFFIXES),
        _word(rng, "family name", _FAMILY_NAME_SUFFIXES),
    )


def city_name(rng: RandomColumnGenerator) -> Column:
    return _word(rng, "city", _TOWN_SUFFIXES)


def random_hostel_name(rng: RandomColumnGenerator) -> Column:
    parts = {"mood": _HOSTEL_ADJECTIVES, "emblem": _HOSTEL_NOUNS, "kind": _HOSTEL_KINDS}
    return concat_ws(" ", *(rng.one_of(label, words) for label, words in parts.items()))


def random_phone_number(rng: RandomColumnGenerator) -> Column:
    """Generate a phone number with the unassigned country code +999."""
    digit_groups = (
        rng.between("area", 100, 999),
        rng.between("exchange", 100, 999),
        rng.between("line", 1000, 9999),
    )
    return concat_ws(" ", lit("+999"), *digit_groups)


def _word(rng: RandomColumnGenerator, label: str, suffixes: list[str]) -> Column:
    parts = {"opening": _NAME_PREFIXES, "middle": _NAME_INFIXES, "ending": suffixes}
    return concat(
        *(rng.one_of(f"{label} {part}", options) for part, options in parts.items())
    )
