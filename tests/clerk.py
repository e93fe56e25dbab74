"""Brute-force reference model for all write jobs, processing requests sequentially in Python."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

STATUSES = ("Registered", "Pending", "Incomplete")


class RequestRefused(Exception):
    pass


def reject_if(condition):
    if condition:
        raise RequestRefused("rejected")


def fail_if(condition):
    if condition:
        raise RequestRefused("error")


def is_at_most(value, limit):
    return value is not None and value <= limit


def trim_excess_spaces(text, width):
    return text and text[:width] + text[width:].rstrip(" ")


def conform_arguments(request, **widths):
    """Return the named arguments as stored; fail if any is null or too long (0 = no limit)."""
    values = {
        name: trim_excess_spaces(request[name], w) if w else request[name]
        for name, w in widths.items()
    }
    fail_if(
        None in values.values()
        or any(w and len(values[n]) > w for n, w in widths.items())
    )
    return values


def round_to_cents(amount):
    return Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def find(table, **filters):
    """Return the first row matching all filters, or None. Nulls never match."""
    if None in filters.values():
        return None
    return next(
        (row for row in table if all(row[k] == v for k, v in filters.items())), None
    )


class ReferenceModel:
    """In-memory model that stores each export as a list-of-dicts attribute, updated in place."""

    def __init__(self, exports, today):
        for name, table in exports.items():
            distinct = {tuple(row.values()): dict(row) for row in table}
            setattr(
                self, name, sorted(distinct.values(), key=lambda row: row.get("id", 0))
            )
        self.today = today
        self.price_history, self.status_history = [], []
        self.last_id = {
            n: max((r.get("id", 0) for r in t), default=0) for n, t in exports.items()
        }
        self.rides_of = defaultdict(list)
        for journey in self.journeys:
            self.rides_of[journey["traveler_id"]].append(journey)

    def answer_all(self, *kinds):
        """Apply requests of the given kinds (default: all) in `seq` order; return the outcomes."""
        outcomes = []
        for request in sorted(self.requests, key=lambda request: request["seq"]):
            if request["kind"] in kinds or not kinds:
                self.note = defaultdict(
                    lambda: None, seq=request["seq"], kind=request["kind"]
                )
                try:
                    fail_if(not hasattr(self, request["kind"]))
                    getattr(self, request["kind"])(request)
                    self.note["outcome"] = "ok"
                except RequestRefused as exc:
                    self.note["outcome"] = exc.args[0]
                outcomes.append(self.note)
        return outcomes

    def insert(self, table, **row):
        self.last_id[table] += 1
        getattr(self, table).append({"id": self.last_id[table], **row})
        return self.last_id[table]

    def sender(self, request):
        traveler = find(self.travelers, email=request["email"])
        reject_if(traveler is None)
        self.note["traveler_id"] = traveler["id"]
        return traveler

    def add_transport_type(self, r):
        reject_if(is_at_most(r["capacity"], 0) or is_at_most(r["avg_interval"], 0))
        mode = conform_arguments(r, type_code=3, name=32, capacity=0, avg_interval=0)
        mode["code"] = mode.pop("type_code")
        reject_if(
            any(
                find(self.transport_types, **{key: mode[key]})
                for key in ("code", "name")
            )
        )
        self.transport_types.append(mode)

    def add_zone(self, r):
        reject_if(is_at_most(r["price"], 0.001))
        self.last_id["fare_zones"] += 1
        zone = conform_arguments(r, name=32, price=0)
        reject_if(find(self.fare_zones, name=zone["name"]))
        self.note["zone_id"] = self.last_id["fare_zones"]
        self.fare_zones.append({"id": self.note["zone_id"], **zone})

    def add_station(self, r):
        reject_if(not find(self.fare_zones, id=r["zone_id"]))
        reject_if(not find(self.transport_types, code=r["type_code"]))
        station = conform_arguments(
            r, station_id=0, name=64, town=32, zone_id=0, type_code=0
        )
        station["id"] = station.pop("station_id")
        reject_if(find(self.stations, id=station["id"]))
        self.stations.append(station)

    def add_line(self, r):
        reject_if(not find(self.transport_types, code=r["type_code"]))
        line = conform_arguments(r, line_code=3, type_code=0)
        reject_if(find(self.line_stops, line_code=line["line_code"]))
        self.line_stops.append({**line, "station_id": None, "stop_position": None})

    def add_station_to_line(self, r):
        station = find(self.stations, id=r["station_id"])
        reject_if(not station)
        line = {"line_code": r["line_code"], "type_code": station["type_code"]}
        reject_if(not find(self.line_stops, **line))
        stop = conform_arguments(r, station_id=0, stop_position=0)
        for key, value in stop.items():
            reject_if(find(self.line_stops, line_code=r["line_code"], **{key: value}))
        placeholder = {**line, "station_id": None, "stop_position": None}
        self.line_stops = [row for row in self.line_stops if row != placeholder] + [
            line | stop
        ]

    def add_person(self, r):
        reject_if(find(self.travelers, email=trim_excess_spaces(r["email"], 128)))
        person = conform_arguments(
            r,
            firstname=32,
            lastname=32,
            email=128,
            phone=10,
            address=0,
            town=32,
            zipcode=5,
        )
        self.note["traveler_id"] = self.insert("travelers", **person, login=None)

    def add_offer(self, r):
        reject_if(is_at_most(r["duration_months"], 0))
        reject_if(
            not all(
                find(self.fare_zones, id=r[key]) for key in ("zone_from", "zone_to")
            )
        )
        offer = conform_arguments(
            r, offer_code=5, name=32, price=0, duration_months=0, zone_from=0, zone_to=0
        )
        offer["code"] = offer.pop("offer_code")
        fail_if(r["price"] <= 0 or r["zone_to"] < r["zone_from"])
        fail_if(find(self.offers, code=offer["code"]))
        self.offers.append(offer)

    def update_offer_price(self, r):
        offer = find(self.offers, code=r["offer_code"])
        reject_if(is_at_most(r["price"], 0) or not offer)
        fail_if(r["price"] is None)
        if r["price"] != offer["price"]:
            prices = round_to_cents(offer["price"]), round_to_cents(r["price"])
            fail_if(max(prices) >= 10**8)
            self.price_history.append(
                (r["seq"], offer["code"], r["received_at"], *prices)
            )
        self.note["old_price"], offer["price"] = offer["price"], r["price"]

    def add_subscription(self, r):
        traveler_id = self.sender(r)["id"]
        reject_if(not find(self.offers, code=r["offer_code"]))
        reject_if(
            any(
                find(self.subscriptions, traveler_id=traveler_id, status=s)
                for s in STATUSES[1:]
            )
        )
        fail_if(r["on_date"] is None)
        self.note["subscription_id"] = self.insert(
            "subscriptions",
            traveler_id=traveler_id,
            offer_code=r["offer_code"],
            date_subscribed=r["on_date"],
            status="Incomplete",
            bank_account_provided=False,
            proof_of_address_provided=False,
        )

    def reachable_subscription(self, subscription_id):
        return find(self.subscriptions, id=subscription_id)

    def update_status(self, r):
        subscription = self.reachable_subscription(r["subscription_id"])
        reject_if(r["status"] not in (*STATUSES, None) or not subscription)
        fail_if(r["status"] is None)
        if r["status"] != subscription["status"]:
            email = (find(self.travelers, id=subscription["traveler_id"]) or {}).get(
                "email"
            )
            statuses = subscription["status"], r["status"]
            entry = (
                r["seq"],
                email,
                subscription["offer_code"],
                r["received_at"],
                *statuses,
            )
            self.status_history.append(entry)
        self.note.update(
            subscription_id=subscription["id"], old_status=subscription["status"]
        )
        subscription["status"] = r["status"]

    def list_subscription(self, r):
        pass

    def add_service(self, r):
        reject_if(r["discount"] not in (*range(101), None))
        reject_if(find(self.services, name=trim_excess_spaces(r["service_name"], 32)))
        name = conform_arguments(r, service_name=32, discount=0)["service_name"]
        self.note["service_id"] = self.insert(
            "services", name=name, discount=r["discount"]
        )

    def update_service(self, r):
        service = find(self.services, name=r["service_name"])
        reject_if(r["discount"] not in (*range(101), None) or not service)
        fail_if(r["discount"] is None)
        self.note["old_discount"], service["discount"] = (
            service["discount"],
            r["discount"],
        )

    def contracts_of(self, traveler_id):
        return [
            row for row in self.staff_contracts if row["employee_id"] == traveler_id
        ]

    def add_contract(self, r):
        person = self.sender(r)
        for contract in self.contracts_of(person["id"]):
            reject_if(
                contract["date_end"] is None
                or is_at_most(r["on_date"], contract["date_end"])
            )
        fail_if(person["firstname"] == "")
        initials = (chr(ord(person["firstname"][0]) + offset) for offset in range(27))
        used_logins = {traveler["login"] for traveler in self.travelers}
        available_logins = [
            c
            for c in (f"{person['lastname'][:6]}_{i}" for i in initials)
            if c not in used_logins
        ]
        reject_if(not available_logins)
        service = conform_arguments(r, on_date=0, service_name=32)["service_name"]
        self.note["login"] = person["login"] = person["login"] or available_logins[0]
        self.note["contract_id"] = self.insert(
            "staff_contracts",
            employee_id=person["id"],
            service_name=service,
            date_start=r["on_date"],
            date_end=None,
        )

    def end_contract(self, r):
        self.note["closed"] = 0
        person = self.sender(r)
        open_contracts = [
            row for row in self.contracts_of(person["id"]) if row["date_end"] is None
        ]
        reject_if(not open_contracts)
        fail_if(
            any(is_at_most(r["on_date"], row["date_start"]) for row in open_contracts)
        )
        for contract in open_contracts:
            contract["date_end"] = r["on_date"]
        self.note.update(
            login=person["login"], closed=len(open_contracts) if r["on_date"] else 0
        )

    def update_employee_mail(self, r):
        person = find(self.travelers, login=r["login"])
        reject_if(not person)
        self.note["traveler_id"] = person["id"]
        old_email = person["email"]
        if trim_excess_spaces(r["email"], 128) != old_email:
            reject_if(find(self.travelers, email=trim_excess_spaces(r["email"], 128)))
            person.update(conform_arguments(r, email=128))
        self.note["old_email"] = old_email

    def add_journey(self, r):
        traveler_id = self.sender(r)["id"]
        start, end = r["start_time"], r["end_time"]
        fail_if(start is None or end is None)
        reject_if(end - start > timedelta(hours=24))
        for existing in self.rides_of[traveler_id]:
            if existing["end_time"] is not None:
                reject_if(
                    existing["start_time"] <= end and existing["end_time"] >= start
                )
        journey = conform_arguments(
            r, start_time=0, end_time=0, start_station=0, end_station=0
        )
        station_ids = {station["id"] for station in self.stations}
        fail_if(
            end <= start or not {r["start_station"], r["end_station"]} <= station_ids
        )
        self.note["journey_id"] = self.insert(
            "journeys", traveler_id=traveler_id, **journey
        )
        self.rides_of[traveler_id].append(journey)

    def issue(self, traveler_id, year, month):
        start_times = [journey["start_time"] for journey in self.rides_of[traveler_id]]
        journey_count = sum(
            (start.year, start.month) == (year, month) for start in start_times
        )
        prices = {offer["code"]: Decimal(str(offer["price"])) for offer in self.offers}
        subscription_total = sum(
            prices.get(row["offer_code"], 0)
            for row in self.subscriptions
            if row["traveler_id"] == traveler_id and row["status"] == "Registered"
        )
        month_start = date(year, month, 1)
        active_contracts = [
            (contract["date_start"], contract["id"], service["discount"])
            for contract in self.contracts_of(traveler_id)
            if contract["date_start"]
            <= month_start
            <= (contract["date_end"] or month_start)
            and (service := find(self.services, name=contract["service_name"]))
        ]
        discount = max(active_contracts)[2] if active_contracts else None
        amount = float(
            round_to_cents(
                (10 * journey_count + round_to_cents(subscription_total))
                * (100 - (discount or 0))
                / 100
            )
        )
        if amount == 0:
            return None
        key = {"traveler_id": traveler_id, "bill_year": year, "bill_month": month}
        self.insert(
            "bills", **key, amount=amount, is_paid=False, discount_applied=discount
        )
        return self.bills[-1]

    def bill_of(self, traveler_id, r):
        period = {name: r[name] for name in ("bill_year", "bill_month")}
        return find(self.bills, traveler_id=traveler_id, **period)

    def add_bill(self, r):
        traveler_id = self.sender(r)["id"]
        year = r["bill_year"]
        month = r["bill_month"]
        reject_if(
            year is not None
            and (year, month or 0) >= (self.today.year, self.today.month)
        )
        reject_if(self.bill_of(traveler_id, r))
        if year is None or month is None:
            return None
        fail_if(not 1 <= month <= 12)
        if bill := self.issue(traveler_id, year, month):
            self.note.update(bill_id=bill["id"], amount=bill["amount"])
            self.note["discount"] = bill["discount_applied"]
        return bill

    def pay_bill(self, r):
        if bill := self.bill_of(self.sender(r)["id"], r) or self.add_bill(r):
            reject_if(bill["amount"] == 0)
            bill["is_paid"] = True
            self.note.update(bill_id=bill["id"], amount=bill["amount"])

    def generate_bill(self, r):
        self.note.update(new_bills=0, total=0.0)
        year, month = r["bill_year"], r["bill_month"]
        if year is None or month is None:
            return
        fail_if(not 1 <= month <= 12)
        reject_if((year, month) >= (self.today.year, self.today.month))
        billed_keys = {
            (b["traveler_id"], b["bill_year"], b["bill_month"]) for b in self.bills
        }
        for traveler in self.travelers:
            key = traveler["id"], year, month
            if key not in billed_keys and (bill := self.issue(*key)):
                self.note["new_bills"] += 1
                self.note["total"] += bill["amount"]
