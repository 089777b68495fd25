SELECT user_id, address, age FROM dated
