"""Fare quotes: accuracy on later trips, and rides with odd or unknown values."""

import datetime as dt
from kerbside.operators.fares import learn_fares, quote_fares

RIDES = "pickup_location_id int, dropoff_location_id int, trip_distance_miles double, total_amount double"


def test_zones_with_fares_of_their_own(spark):
    """Rides from zone 9 cost a flat 70 dollars, and others 5 dollars a mile."""
    past = [(zone, 1, float(miles), 70.0 if zone == 9 else 5.0 * miles) for zone in (1, 2, 9) for miles in (1, 2, 4) for _ in range(40 if zone < 9 else 30)]
    model = learn_fares(spark.createDataFrame(past, RIDES))
    rides = [(9, 1, 2.0, None), (1, 1, 2.0, None), (None, None, 2.0, None), (77, 1, 3.0, None), (1, 1, 5000.0, None), (1, 1, None, None), (1, 9, 0.0, None)]
    quotes = quote_fares(spark.createDataFrame(rides, RIDES), model).collect()
    found = {(r.pickup_location_id, r.dropoff_location_id, r.trip_distance_miles): r.quoted_amount for r in quotes}
    assert found == {(9, 1, 2.0): 70, (1, 1, 2.0): 10, (None, None, 2.0): 10, (77, 1, 3.0): 10, (1, 1, 5000.0): 20, (1, 1, None): 5, (1, 9, 0.0): 5}


def test_nothing_to_learn_from(spark):
    model = learn_fares(spark.createDataFrame([], RIDES))
    assert quote_fares(spark.createDataFrame([(1, 2, 3.0, 4.0)], RIDES), model).first().quoted_amount == 0
