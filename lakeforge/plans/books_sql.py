"""Expected-result SQL (DuckDB dialect) for the library questions."""

BOOKS_AFTER_2014_SQL = "SELECT book_id, title, published FROM books WHERE published >= DATE '2015-01-01'"
DEAREST_BOOKS_SQL = """SELECT row_number() OVER (ORDER BY price DESC, book_id)::INTEGER AS position, book_id, title,
  price, author_name, publisher_name FROM books ORDER BY price DESC, book_id LIMIT 10"""
BOOKS_PER_PUBLISHER_LOCATION_SQL = """SELECT publisher_id, min(publisher_name), min(publisher_state),
  min(publisher_city), count(*) AS books FROM books GROUP BY publisher_id"""
BOOKS_PER_AUTHOR_SQL = "SELECT author_id, min(author_name), count(*) AS books FROM books GROUP BY author_id"
MOST_PUBLISHED_AUTHOR_SQL = """SELECT author_id, min(author_name), count(*) AS books FROM books GROUP BY author_id
ORDER BY books DESC, author_id LIMIT 1"""
AUTHORS_OUTSIDE_STATES_SQL = """SELECT author_id, min(author_name) FROM books GROUP BY author_id
HAVING bool_or(publisher_state NOT IN ('PR', 'SC', 'RS'))"""
LARGEST_PUBLISHERS_SQL = """SELECT row_number() OVER (ORDER BY count(*) DESC, publisher_id)::INTEGER AS position,
  publisher_id, min(publisher_name), count(*) AS books FROM books GROUP BY publisher_id
ORDER BY books DESC, publisher_id LIMIT 5"""
