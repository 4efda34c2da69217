-- The names of the passenger columns.
SELECT unnest([
    'sex', 'age', 'family_size', 'fare', 'first_class', 'second_class', 'third_class', 'survived'
]) AS column_name
