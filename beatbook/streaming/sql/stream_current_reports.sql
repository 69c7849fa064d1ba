SELECT * EXCLUDE (change_type, wins) FROM updates WHERE wins AND change_type <> 'WITHDRAWN'
