"""Random exports with low-cardinality keys, so nearly every request conflicts with another.

All people, addresses and logins are synthetic, and many values are deliberate edge cases.
"""

import random
from datetime import date, datetime, timedelta

OVERLONG_EMAIL = "w" * 130
EMAILS = [f"p{n}@example.test" for n in range(1, 41)]
FIRST_NAMES = ["Ann", "Abe", "Bo", "zoé", "𝒜da", ""]
LAST_NAMES = ["Roy", "Roy", "Martinez", "Martineau", "Full", "Nearly", ""]
LOGINS = [f"{prefix}_{letter}" for prefix in ("Roy", "Martin", "") for letter in "ABCz"]
STATUSES = ["Registered", "Registered", "Registered", "Pending", "Incomplete"]

# Relative frequency of each request kind in the backlog.
KIND_WEIGHTS = {
    "add_transport_type": 5,
    "add_zone": 2,
    "add_station": 3,
    "add_line": 2,
    "add_station_to_line": 12,
    "add_person": 5,
    "add_offer": 4,
    "add_subscription": 10,
    "add_service": 2,
    "add_contract": 14,
    "add_journey": 24,
    "update_status": 12,
    "update_offer_price": 4,
    "update_service": 2,
    "update_employee_mail": 7,
    "end_contract": 10,
    "add_bill": 6,
    "pay_bill": 8,
    "generate_bill": 1,
    "list_subscription": 4,
    "no_such_kind": 1,
}


class RandomDataGenerator(random.Random):
    def pick(self, common_values, *edge_cases):
        """Return a random common value, or occasionally one of the edge cases."""
        return (
            self.choice(edge_cases)
            if edge_cases and self.random() < 0.12
            else self.choice(list(common_values))
        )

    def day(self):
        boundary_dates = (
            date(2023, 10, 31),
            date(2024, 1, 1),
            date(2024, 1, 31),
            date(2023, 3, 1),
        )
        return self.pick(
            [date(2023, 6, 1) + timedelta(self.randrange(300))], *boundary_dates
        )

    def ride(self):
        # Cover both DST transitions in Paris: DST ends on the first night and starts on the last.
        night = self.choice(
            [(2023, 10, 28), (2024, 1, 31), (2024, 1, 31), (2024, 3, 30)]
        )
        start = datetime(*night, 18) + timedelta(minutes=10 * self.randrange(120))
        minutes = self.pick(
            [10, 10, 20, 30, 50], 0, -20, 24 * 60, 24 * 60 + 1, 10, 10, 10, 10
        )
        return start, start + timedelta(minutes=minutes)

    def traveler(self):
        return 1 if self.random() < 1 / 3 else self.randint(1, 30)


def _generate_travelers(rng):
    def make_traveler(traveler_id, email, login):
        names = rng.choice(FIRST_NAMES), rng.choice(LAST_NAMES)
        town = rng.choice(["Paris", "paris", "Villejuif"])
        return (
            traveler_id,
            *(("Ann", "Roy") if traveler_id == 1 else names),
            email,
            "0",
            "",
            town,
            "1",
            login,
        )

    logins = {2: "Roy_A", 3: "Martin_A", 4: "Martin_B", 5: "Roy_z", 6: "_A", 7: "Roy_C"}
    emails = dict(enumerate(EMAILS[:27], start=1)) | {7: OVERLONG_EMAIL}
    travelers = [
        make_traveler(traveler_id, email, logins.get(traveler_id))
        for traveler_id, email in emails.items()
    ]
    # Use up all candidate logins for one last name and all but two for another.
    used_logins = [f"Full_{chr(65 + n)}" for n in range(28)] + [
        f"Nearly_{chr(67 + n)}" for n in range(26)
    ]
    return travelers + [
        make_traveler(-1 - n, f"old{n}@example.test", login)
        for n, login in enumerate(used_logins)
    ]


def _generate_request(rng, seq):
    start, end = rng.ride()
    padded = "Pad" + " " * 70
    kind = rng.choices(list(KIND_WEIGHTS), list(KIND_WEIGHTS.values()))[0]
    sets_email = kind in ("add_person", "update_employee_mail")
    emails = (
        EMAILS[1:7] + EMAILS[27:] if sets_email else [EMAILS[rng.traveler() - 1]] * 30
    )
    return {
        "seq": seq,
        "received_at": datetime(2024, 2, 1) + timedelta(minutes=seq % 2**20 // 7),
        "kind": kind,
        "email": rng.pick(
            emails + EMAILS[27:], None, OVERLONG_EMAIL, EMAILS[0].upper(), "e" * 129
        ),
        "start_time": rng.pick([start], None, start),
        "end_time": rng.pick([end], None, end),
        "start_station": rng.pick(range(1, 13), None, 16),
        "end_station": rng.pick(range(1, 13), None, 17),
        "bill_year": rng.pick([2023, 2024, 2024], None, 2025),
        "bill_month": rng.pick([1, 1, 2, 2, 10], None, 0, 3, 13),
        "subscription_id": rng.pick([*range(1, 56), *[3] * 20], None),
        "status": rng.pick(STATUSES, None, "pending"),
        "offer_code": rng.pick(
            ["MON", "YR", "FREE", "N1", "N2"], None, "DEAR", padded, "toolong"
        ),
        "on_date": rng.pick([rng.day()], None),
        "service_name": rng.pick(
            ["Ops", "Board", "New", "Newer"], None, padded, "s" * 33
        ),
        "discount": rng.pick([0, 15, 33, 50, 100], None, -1, 101),
        "login": rng.pick(LOGINS, None, "roy_a"),
        "firstname": rng.pick(FIRST_NAMES, None, padded),
        "lastname": rng.choice(LAST_NAMES),
        "phone": rng.pick(["0123456789"], "01234567890", ""),
        "address": "1 'Quoted' Road\nSecond line",
        "town": rng.pick(["Paris"], None, padded),
        "zipcode": "75001",
        "name": rng.pick(
            [f"N{n}" for n in range(20)], None, "Centre", "Bus", padded, "n" * 65
        ),
        "price": rng.pick(
            [10.05, 30.001, 1.125, 7.5], None, 0.0, 0.001, -1.0, 1e8, 2e8
        ),
        "duration_months": rng.pick([1, 12], None, 0),
        "zone_from": rng.pick([1, 2], None, 7),
        "zone_to": rng.pick([2, 3, 6], None, 4),
        "zone_id": rng.pick([1, 2, 6, 7], None, 4),
        "type_code": rng.pick(
            (
                [f"T{n}" for n in range(20)]
                if kind == "add_transport_type"
                else ["M", "M", "B", "T1"]
            ),
            None,
            "M",
            padded,
            "LONG",
        ),
        "capacity": rng.pick([100], None, 0),
        "avg_interval": rng.pick([3], None, -1),
        "station_id": rng.pick(range(1, 20), None),
        "line_code": rng.pick(
            ["M1", "M2", "M2", "M2", "B1", "N1"], None, padded, "LONG"
        ),
        "stop_position": rng.pick(range(-2, 12), None),
    }


def generate_skewed_exports(seed, requests=1000):
    """Generate exports for `write_exports`. Traveler 1 is a hot key with a third of the rows."""
    rng = RandomDataGenerator(seed)
    journeys = []
    for i in range(1, 121):
        start, end = rng.ride()
        if rng.random() < 0.7:
            start, end = (time - timedelta(days=3) for time in (start, end))
        stations = rng.pick(range(1, 7), 12, 99), rng.pick(range(1, 7), None, 12, 99)
        journeys.append(
            (2**33 + i, rng.traveler(), start, rng.pick([end], None), *stations)
        )
    months = [(2023, 10), (2023, 13), (2024, 1), (2022, 5), (2024, 4)]
    billed_keys = rng.sample(
        [(n, *month) for n in range(1, 31) for month in months], 45
    )
    first_seq = rng.choice([-50, 2**40])
    backlog = [
        _generate_request(rng, first_seq + 3 * n + rng.randrange(3))
        for n in range(requests)
    ]
    rng.shuffle(backlog)
    return {
        "transport_types": [
            ("M", "Metro", 300, 2),
            ("B", "Bus", 2, 5),
            ("H", "Horse", 0, 0),
        ],
        "fare_zones": [
            (1, "Centre", 1.5),
            (2, "Ring", 2.25),
            (3, "Outer", 0.1),
            (5, "Far", 4.0),
        ],
        "stations": [
            (
                station_id,
                rng.choice(["Alma", "alma", "Cité", "Étang", " Arc", "Bercy", "Opéra"]),
                rng.choice(["Paris", "Villejuif", "VILLEJUIF", "Villejuif "]),
                rng.pick([1, 2, 3], 4, 5),
                rng.pick("MMMB", "H", "X"),
            )
            for station_id in range(1, 15)
        ],
        "line_stops": [
            *(
                ("M1", "M", station, position)
                for station, position in [(1, -1), (2, 0), (3, 7), (1, 9)]
            ),
            *(
                ("B1", "B", station, position)
                for station, position in [(4, 1), (99, 2), (3, 3), (2, 4)]
            ),
            ("M1", "M", None, 3),
            ("M2", "M", None, None),
            ("X1", "X", 5, 1),
            ("X1", "X", 6, 2),
        ],
        "offers": [
            ("MON", "Monthly", 10.05, 1, 1, 2),
            ("YR", "Yearly", 30.0, 12, 1, 3),
            ("FREE", "Monthly", 0.0, 0, 3, 1),
            ("DEAR", "Unsold", 1e8, -1, 1, 1),
        ],
        "services": [(1, "Ops", 50), (2, "Board", 100), (4, "Idle", 120)],
        "travelers": _generate_travelers(rng),
        "staff_contracts": [
            (
                n,
                rng.randint(2, 10),
                rng.choice(["Ops", "Ops", "Board", "New"]),
                rng.day(),
                end,
            )
            for n, end in enumerate(
                [rng.day() for _ in range(10)] + [None] * 6, start=1
            )
        ],
        "subscriptions": [
            (
                subscription_id,
                rng.traveler(),
                rng.pick(["MON", "YR"], "FREE", "N1"),
                rng.day(),
                rng.pick(STATUSES, "registered"),
                rng.choice([True, None]),
                False,
            )
            for subscription_id in range(1, 41)
        ],
        "journeys": journeys + rng.sample(journeys, 10) + journeys[:1] * 40,
        "bills": [
            (
                bill_id,
                traveler_id,
                month,
                year,
                rng.pick([12.5, 30.0], 0.0, -3.0),
                is_paid,
                None,
            )
            for bill_id, (traveler_id, year, month) in enumerate(billed_keys, start=1)
            for is_paid in [rng.choice([True, False, False, None])]
        ],
        "requests": backlog,
        "price_archive": [
            (
                3 * n,
                rng.choice(["MON", "GONE"]),
                rng.ride()[0],
                rng.pick([1.25], None),
                7.5,
            )
            for n in range(20)
        ],
        "status_archive": [
            (
                entry_id,
                rng.pick([EMAILS[rng.traveler() // 10]], None, EMAILS[0].upper()),
                rng.pick(["MON"], "YR"),
                datetime(2023, 10, 29, rng.randrange(6), 30),
                *(rng.pick(STATUSES, None, "pending") for _ in range(2)),
            )
            for entry_id in rng.sample(range(-100, 1000), 300)
        ],
    }
