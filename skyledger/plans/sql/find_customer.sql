-- Customers whose email is exactly the travel desk's address.
SELECT customer_id, full_name, email, phone FROM customers WHERE email = 'desk@larkspur-travel.example'
