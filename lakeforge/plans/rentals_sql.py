"""DuckDB SQL stating the expected result of the rental star."""


def _last(entity: str, columns: list[str]) -> str:
    return (f"{entity} AS (SELECT {entity}_id, {', '.join(columns)} FROM car_rentals "
            f"QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY rental_date DESC, rental_id DESC) = 1)")


def _moment(day: str, time: str) -> str:
    return (f"CASE WHEN regexp_full_match({time}, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN {day}::TIMESTAMP + "
            f"to_minutes(split_part({time}, ':', 1)::INTEGER * 60 + split_part({time}, ':', 2)::INTEGER) END")


RENTAL_STAR_SQL = "WITH " + ",\n".join([
    _last("customer", ["customer_name", "customer_city", "customer_state", "customer_country"]),
    _last("car", ["car_km", "car_class", "car_brand", "car_model", "car_year"]),
    _last("fuel", ["fuel_type"]), _last("seller", ["seller_name", "seller_sex", "seller_state"])]) + f"""
SELECT r.rental_id, {_moment('r.rental_date', 'r.rental_time')} AS rented_at,
  {_moment('r.return_date', 'r.return_time')} AS returned_at, r.days, r.daily_rate,
  r.customer_id, customer.customer_name, customer.customer_city, customer.customer_state, customer.customer_country,
  r.car_id, car.car_km, car.car_class, car.car_brand, car.car_model, car.car_year,
  r.fuel_id, fuel.fuel_type, r.seller_id, seller.seller_name, seller.seller_sex, seller.seller_state
FROM car_rentals r JOIN customer ON r.customer_id = customer.customer_id JOIN car ON r.car_id = car.car_id
  JOIN fuel ON r.fuel_id = fuel.fuel_id JOIN seller ON r.seller_id = seller.seller_id"""

FLEET_UTILISATION_SQL = "WITH " + _last("car", ["car_class"]) + """,
d AS (SELECT r.car_id, car.car_class, r.daily_rate, r.rental_date + i::INTEGER AS day
  FROM car_rentals r JOIN car ON r.car_id = car.car_id, range(r.days) t(i) WHERE r.days >= 1 AND r.customer_id IS NOT NULL
  AND r.fuel_id IS NOT NULL AND r.seller_id IS NOT NULL)
SELECT date_trunc('month', day)::DATE AS month, car_class, count(*) AS rented_days, count(DISTINCT (car_id, day)) AS busy_days,
  sum(daily_rate) AS revenue FROM d GROUP BY month, car_class"""
